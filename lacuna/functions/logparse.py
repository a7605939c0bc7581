"""Column expressions that read the imputation service's run records from log lines.

A run record line looks like::

    Time Consumed(s)=<int> manual_predictors=[...] ... target_year='2008'
    target='<code>' ... scheme=<Schema.NAME: 'label'> ... dataset='<code>'

Fields are read with lazy regular expressions over the whole (possibly
multi-line) text, so each field takes the shortest text that lets the rest of
the pattern match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker of a run record, matched in any case when selecting lines.
RUN_MARKER = "time consumed(s)="
# Whole-record pattern: seconds text, scheme name and scheme label.
RECORD_PATTERN = r"(?s)^.*?Time Consumed\(s\)=(.*?) .*? scheme=<Schema\.(.*?): '(.*?)'.*$"

# Access text: quoted method, path and protocol, then a three-digit status.
ACCESS_PATTERN = r'"[^"\s]+ ([^"\s]+) HTTP/[^"\s]*" ([0-9]{3})(?:[^0-9]|$)'


def is_run_record(line: str | Column = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.lower(line).contains(RUN_MARKER)


def seconds(line: str | Column = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(line, RECORD_PATTERN, 1).try_cast("int")


def scheme(line: str | Column = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(line, RECORD_PATTERN, 2)


def scheme_label(line: str | Column = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(line, RECORD_PATTERN, 3)


def quoted_field(name: str, line: str | Column = "line") -> Column:
    """The text inside ``name='...'``, NULL when the line has no such field."""
    line = F.col(line) if isinstance(line, str) else line
    pattern = rf"(?s){name}='(.*?)'"
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def manual_predictors(line: str | Column = "line") -> Column:
    """Quoted codes in the list after ``manual_predictors=``; empty for None or no list."""
    line = F.col(line) if isinstance(line, str) else line
    listed = F.regexp_extract(line, r"(?s)manual_predictors=\[(.*?)\]", 1)
    return F.regexp_extract_all(listed, F.lit(r"'(.*?)'"), 1)


def access_path(line: str = "line") -> Column:
    """The requested path without its query part; empty when the line holds no access text."""
    return F.substring_index(F.regexp_extract(line, ACCESS_PATTERN, 1), "?", 1)


def access_status(line: str = "line") -> Column:
    """The response status; NULL when the line holds no access text."""
    return F.regexp_extract(line, ACCESS_PATTERN, 2).try_cast("int")
