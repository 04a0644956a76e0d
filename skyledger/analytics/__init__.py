"""Daily, time series, geospatial and sketch-based reports on the observation history."""
