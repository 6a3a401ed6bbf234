"""Test the JDBC jobs against an embedded, in-process Derby database."""

from __future__ import annotations
from uuid import uuid4

import pytest

from tests.builders import values
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.operators.facts import resolve_keys
from tillhouse.plans.load import import_star
from tillhouse.sources.jdbc import SETTINGS_PREFIX, Database


@pytest.fixture
def database(spark):
    return Database.embedded(spark, uuid4().hex)


def test_jdbc_settings_are_read_from_session_config_and_must_be_complete(spark):
    session = spark.newSession()
    # The URL and credentials are dummy values; no connection is opened.
    session.conf.set(SETTINGS_PREFIX + "url", "jdbc:mysql://db.invalid/shop")
    session.conf.set(SETTINGS_PREFIX + "user", "loader")
    with pytest.raises(ValueError, match="jdbc.password"):
        Database.configured_or_embedded(session).__enter__()

    session.conf.set(SETTINGS_PREFIX + "password", "made-up")
    database = Database.configured(session)
    assert database.quoted("year") == "`year`"
    assert "made-up" not in repr(database)
