"""Reports and models for a sensor fleet, implemented as DataFrame transformations."""
