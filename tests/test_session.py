"""Settings that jobs change for a while."""

from __future__ import annotations

import pytest

from cuelink.session import shuffles_freed

NAME = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_the_setting_for_shuffle_files_comes_back_also_after_an_error(spark):
    before = spark.conf.get(NAME)
    with pytest.raises(ValueError), shuffles_freed(spark):
        assert spark.conf.get(NAME) == "true"
        raise ValueError
    assert spark.conf.get(NAME) == before
