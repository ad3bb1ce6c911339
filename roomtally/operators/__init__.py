"""Generic DataFrame operators with no reservation or advertising domain logic."""
