"""Tests for the viewledger package."""

import pytest

pytest.register_assert_rewrite("tests.support")
