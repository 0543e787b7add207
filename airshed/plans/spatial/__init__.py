"""Spatial analyses that compare each station with its neighbours."""
