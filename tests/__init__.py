"""Tests for the crewledger library."""
