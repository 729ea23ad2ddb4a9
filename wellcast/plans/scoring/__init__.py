"""Jobs that apply, evaluate and explain rule-based models."""
