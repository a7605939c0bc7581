"""DataFrame-in, DataFrame-out operators over the panel, the survey and the run log."""
