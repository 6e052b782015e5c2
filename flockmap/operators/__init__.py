"""Analysis operators: functions and fitted models that operate on DataFrames."""
