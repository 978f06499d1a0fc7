"""Quoting and escaping for stored Spark SQL statements, which cannot use bind parameters."""


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def file_relation_sql(file_format: str, path: str) -> str:
    """Build a SQL relation over the files at ``path``; Spark relists them for every statement."""
    return f"{file_format}.`" + path.replace("`", "``") + "`"
