"""Jobs that profile, explore and resample loan applications."""
