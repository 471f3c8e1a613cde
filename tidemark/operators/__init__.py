"""DataFrame-to-DataFrame operators for keyed time series and change logs."""
