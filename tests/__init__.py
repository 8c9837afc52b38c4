"""Tests for the stowline package."""
