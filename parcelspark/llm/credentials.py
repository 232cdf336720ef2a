"""Credentials in texts, found by one automaton for all rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.automaton import Rule, Scanner
from parcelspark.llm.texts import SPANS, code_points, per_text

ASSIGNED = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
                "A-Za-z0-9+/_.=-", 8, any_case=True)
ACCESS_KEY = Rule("access", "AKIA", "A-Z0-9", 12)
LONG_HEX = Rule("hex", "", "0-9a-f", 32)
REPOSITORY_TOKEN = Rule("repository", "gh[pousr]_", "A-Za-z0-9", 30)
SIGNED_TOKEN = Rule("signed", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.", "A-Za-z0-9_-", 16)
PRIVATE_KEY = Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----[\x0D\x0A]*", "A-Za-z0-9+/=\x0d\x0a", 32)

RULES = [ASSIGNED, ACCESS_KEY, LONG_HEX, REPOSITORY_TOKEN, SIGNED_TOKEN, PRIVATE_KEY]


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with the secrets of each whole text as ``into``: kind, start and end in code points.

    Per kind the matches are the leftmost that do not overlap; all are sorted by start, then by the order of the
    rules.  A null or empty text has none.  A column already named ``into`` is replaced; repeated rows stay.
    """
    scanner = Scanner(rules)

    def spans(data: bytes) -> list[tuple[str, int, int]]:
        found = scanner.scan(data)
        at = code_points(data, [x for start, _, end in found for x in (start, end)])
        return [(rules[rule].kind, at[start], at[end]) for start, rule, end in found]

    return docs.withColumn(into, per_text(spans, SPANS)(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in angle brackets, overlapping ones as one.

    Texts without secrets, and null texts, stay as they are.
    """
    scanner = Scanner(rules)

    def redacted(data: bytes) -> str:
        parts, last = [], 0
        for start, rule, end in scanner.scan(data):
            if start >= last:
                parts += [data[last:start], f"<{rules[rule].kind}>".encode()]
            last = max(last, end)
        return b"".join([*parts, data[last:]]).decode("utf-8", "replace")

    return docs.withColumn(text, F.when(F.col(text).isNotNull(), per_text(redacted, "string")(F.col(text))))
