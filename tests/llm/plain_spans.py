"""Reference implementation of the span queries using Python regular expressions."""

import hashlib
import re


def reference_report(doc_id, text, rules):
    """Return the id, match count per kind and span digest. ``rules`` maps each kind to ``(pattern, predicate)``."""
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    )
    counts = [
        sum(rule_index == i for _, rule_index, _ in spans) for i in range(len(rules))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for _, _, span in spans).encode()).hexdigest(),
    )
