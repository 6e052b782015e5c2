"""Jobs that chain the operators: the staged analysis, training, scoring and tuning."""
