"""Tests for the churn warehouse."""

import pytest

pytest.register_assert_rewrite("tests.support")
