"""Every job as a function of (spark, data_dir), with expected-result SQL beside it."""
