"""Delivery network analytics: site occupancy, parcel destinations and candidate sites."""
