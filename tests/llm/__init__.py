"""Tests for the corpus operators. All texts, credentials and chat turns are synthetic."""
