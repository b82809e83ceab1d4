"""Analytical and loading jobs built from contrail's operators."""
