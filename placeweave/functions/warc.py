"""Column expressions for parsing WET records.

A record's ``content`` is the text after its marker: CRLF, header lines, a blank line, the body and
a trailing blank line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeweave.functions.times import utc_instant

# WET format delimiters, and the pattern a target URI must match to have a plain host.
RECORD_MARKER = "WARC/1.0"
LINE_END = "\r\n"
BLANK_LINE = "\r\n\r\n"
TARGET_URI_PREFIX = "WARC-Target-URI: "
PLAIN_HOST_PATTERN = "WARC-Target-URI: https?://([a-z0-9.]*)/"

_URL_HOST_PATTERN = r"://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def plain_host(content: Column | str) -> Column:
    """Extract the first host with only lower-case letters, digits and dots, followed by a slash.

    A match in the header is also the first match in the record, so the body is decoded and
    searched only when the header has no match.
    """
    header_host, content_host = (
        F.nullif(F.regexp_extract(text, PLAIN_HOST_PATTERN, 1), F.lit(""))
        for text in (header(content), content)
    )
    return F.coalesce(header_host, content_host)


def extract_target_uri(content: Column | str) -> Column:
    """Extract the first ``WARC-Target-URI`` value, or an empty string if it is missing."""
    return F.regexp_extract(content, TARGET_URI_PREFIX + r"([^\r\n]*)", 1)


def parsed_host(content: Column | str) -> Column:
    """Extract the first target URI's lower-cased host (any scheme), without user info or port."""
    return F.nullif(
        F.lower(F.regexp_extract(extract_target_uri(content), _URL_HOST_PATTERN, 1)),
        F.lit(""),
    )


def extract_fetch_time(content: Column | str) -> Column:
    """Parse the fetch timestamp from ``WARC-Date``, or return null if it is missing or invalid."""
    return utc_instant(F.regexp_extract(content, r"WARC-Date: ([^\r\n]*)", 1))


def header(content: Column | str) -> Column:
    """Extract the text before the first blank line, or the full content if there is none."""
    return F.substring_index(content, BLANK_LINE, 1)


def extract_body(content: Column | str) -> Column:
    """Extract the text after the first blank line, or an empty string if there is none."""
    return F.substr(content, F.length(header(content)) + len(BLANK_LINE) + 1)


def body(content: Column | str) -> Column:
    """Extract the page text, without the header or the trailing blank line."""
    return F.regexp_replace(extract_body(content), BLANK_LINE + r"\z", "")


def extract_header_value(header_text: Column | str, name: str) -> Column:
    """Extract the value of the first header field called ``name``, or null if it is missing."""
    prefix = f"{LINE_END}{name}: "
    lines = F.concat(F.lit(LINE_END), header_text)
    start = F.instr(lines, prefix)
    return F.when(
        start > 0, F.substring_index(F.substr(lines, start + len(prefix)), LINE_END, 1)
    )
