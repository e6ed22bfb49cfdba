"""Jobs for split analysis and single decision trees."""
