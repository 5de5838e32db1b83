"""Operating-period, fleet, track and geospatial analytics."""
