"""Propensity models for ad clicks and booking conversions."""
