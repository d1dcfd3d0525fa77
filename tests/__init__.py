"""Tests for the tillroll library."""

import pytest

pytest.register_assert_rewrite("tests.support")
