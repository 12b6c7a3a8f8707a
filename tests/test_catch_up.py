"""Merged deliveries, the refresh that resumes from the run log, and the database command."""

import uuid

import pytest
from tripmart.period import Period

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_the_period_before():
    assert Period("2015-09-01", "2015-09-07").before() == Period("2015-08-25", "2015-08-31")
