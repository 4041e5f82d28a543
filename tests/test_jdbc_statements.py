"""Upsert statements for database tables (no database is needed to check their text)."""

from eventflow.sinks.jdbc import upsert_statement


def test_mysql_replace_and_update_columns():
    cols = ["url", "cnt"]
    assert upsert_statement("jdbc:mysql://h/db", "url_count", "url_count_staging", ["url"], cols, None) == (
        "REPLACE INTO url_count (url, cnt) SELECT url, cnt FROM url_count_staging")
    assert upsert_statement("jdbc:mysql://h/db", "url_count", "s", ["url"], cols, ["cnt"]) == (
        "INSERT INTO url_count (url, cnt) SELECT url, cnt FROM s ON DUPLICATE KEY UPDATE cnt = VALUES(cnt)")


def test_standard_merge_updates_only_listed_columns():
    stmt = upsert_statement("jdbc:postgresql://h/db", "t", "s", ["url"], ["url", "cnt"], ["cnt"])
    assert stmt.startswith("MERGE INTO t t USING s s ON t.url = s.url ")
    assert "WHEN MATCHED THEN UPDATE SET cnt = s.cnt" in stmt
    assert stmt.endswith("WHEN NOT MATCHED THEN INSERT (url, cnt) VALUES (s.url, s.cnt)")


def test_standard_replace_deletes_then_inserts_the_staged_keys():
    stmt = upsert_statement("jdbc:postgresql://h/db", "t", "s", ["url"], ["url", "cnt"], None)
    delete, insert = stmt.split("; ")
    assert delete == "DELETE FROM t WHERE EXISTS (SELECT 1 FROM s s WHERE t.url = s.url)"
    assert insert == "INSERT INTO t (url, cnt) SELECT url, cnt FROM s"
