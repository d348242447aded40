"""End-to-end forecasting and exploration plans built from the operators."""
