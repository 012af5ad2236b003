"""Library test suite. Enables pytest assertion rewriting so shared helpers report detailed failures."""

import pytest

pytest.register_assert_rewrite("tests.support")
