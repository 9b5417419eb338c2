"""Tests for the training corpus operators. All test texts are synthetic."""
