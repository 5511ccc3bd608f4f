"""Configurations, whole jobs and ready-made queries over a data folder."""
