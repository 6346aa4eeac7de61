"""Generic DataFrame operators with no network or customer domain logic."""
