"""Jobs that predict the risk score of a loan."""
