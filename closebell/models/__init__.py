"""Models trained on price bars. Training aggregations are distributed; only fixed-size parameters are collected."""
