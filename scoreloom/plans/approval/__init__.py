"""Jobs that predict whether a loan is approved."""
