"""Shared test data builders and assertion helpers. All match data is synthetic."""
