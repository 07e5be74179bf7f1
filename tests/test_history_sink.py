"""What the history sink asks of a database, with a stand-in for the connection."""

import pytest

from quoteflow.streaming.history import commit_once, run_id


class Connection:
    """Made up: notes all statements, and knows the batches of committed ledger entries."""

    def __init__(self, fails=""):
        self.done, self.open, self.ledger, self.fails = [], [], set(), fails

    def getMetaData(self):
        return self

    def getIdentifierQuoteString(self):
        return '"'

    def setAutoCommit(self, on):
        assert not on

    def prepareStatement(self, sql):
        return Statement(self, sql)

    def commit(self):
        self.done += [sql for sql, _ in self.open]
        self.ledger |= {values for sql, values in self.open if "_batches" in sql}
        self.open = []

    def rollback(self):
        self.open = []


class Statement:
    def __init__(self, connection, sql):
        self.connection, self.sql, self.values = connection, sql, ()

    def setString(self, at, value):
        assert at == 1
        self.values = (value,)

    def setLong(self, at, value):
        assert at == 2
        self.values += (value,)

    def executeQuery(self):
        return self

    def next(self):
        return self.values in self.connection.ledger

    def executeUpdate(self):
        if self.connection.fails and self.connection.fails in self.sql:
            raise RuntimeError("made up")
        self.connection.open.append((self.sql, self.values))


def append(connection, run, batch_id):
    return commit_once(connection, "dbo.test", "dbo.test_staging", "dbo.test_batches", ["rank", "uuid"], run, batch_id)


COPY = 'INSERT INTO dbo.test ("rank", "uuid") SELECT "rank", "uuid" FROM dbo.test_staging'
NOTE = 'INSERT INTO dbo.test_batches ("run_id", "batch_id") VALUES (?, ?)'


def test_a_replayed_batch_is_appended_once():
    connection = Connection()
    assert [append(connection, run, batch) for run, batch in [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("b", 0)]] == [True, False, True, True, False]
    assert connection.done == [COPY, NOTE] * 3
    assert not any("DELETE" in sql for sql in connection.done)


@pytest.mark.parametrize("fails", ["FROM dbo.test_staging", "VALUES"])
def test_a_failed_batch_leaves_nothing(fails):
    connection = Connection(fails)
    with pytest.raises(RuntimeError):
        append(connection, "a", 0)
    assert not connection.done and not connection.open
    connection.fails = ""
    assert append(connection, "a", 0) and connection.done == [COPY, NOTE]


def test_runs_are_told_apart_by_their_checkpoints():
    assert run_id("/checkpoints/a") == run_id("/checkpoints/a/") != run_id("/checkpoints/b")
