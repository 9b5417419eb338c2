"""Extract the source IP address, username and event tags from log messages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, concat, lit, regexp_extract

from watchfloor.functions.columns import array_of_matches
from watchfloor.functions.text import unicode_aware

BRUTE_FORCE = "brute_force"
PRIVILEGE_ESC = "privilege_esc"
LOGIN_SUCCESS = "login_success"

# Tags in output order, each mapped to the phrases that trigger it.
TAG_PHRASES = {
    BRUTE_FORCE: ("failed password", "authentication failure", "invalid user"),
    PRIVILEGE_ESC: ("sudo", "su root", "su -"),
    LOGIN_SUCCESS: ("accepted password", "session opened"),
    "logout": ("session closed", "logged out"),
    "port_scan": ("port scan", "nmap"),
    "malware": ("malware", "trojan", "virus", "ransomware"),
}

# Matches four dotted groups of 1-3 digits between word boundaries. Octet ranges are not validated.
IPV4_PATTERN = r"\W((?:\d{1,3}\.){3}\d{1,3})(?!\w)"
# Captures the word after "for", "user" or "by", ignoring case. The lookahead on the first letter
# skips the slower case-insensitive comparison at most positions.
USERNAME_PATTERN = r"(?=[fubFUB])(?iu:for|user|by)\s+(\w+)"


def extract_ip(message: Column) -> Column:
    """Return the first IPv4 address in ``message``, or '' if there is none."""
    # Prepend a space so that an address at the start also follows a non-word character.
    return regexp_extract(concat(lit(" "), message), unicode_aware(IPV4_PATTERN), 1)


def extract_username(message: Column) -> Column:
    """Return the first username in ``message``, or '' if there is none."""
    return regexp_extract(message, unicode_aware(USERNAME_PATTERN), 1)


def matches_tag(folded_message: Column, tag: str) -> Column:
    """Return whether a message normalised by ``fold_case`` contains any of the tag's phrases."""
    return reduce(or_, (folded_message.contains(phrase) for phrase in TAG_PHRASES[tag]))


def extract_tags(folded_message: Column) -> Column:
    """Return all tags matching a message normalised by ``fold_case``; empty if none match."""
    return array_of_matches(
        (matches_tag(folded_message, tag), lit(tag)) for tag in TAG_PHRASES
    )


def has_tag(tag: str) -> Column:
    """Return whether the ``tags`` column contains an exact match for ``tag``; never null."""
    return array_contains("tags", tag).eqNullSafe(True)
