"""A plain Python reading of an endpoint's recorded replies."""

import json


def walk(answers, most, before=0):
    """(attempts made, last reply) of a batch that was sent ``before`` times already."""
    for attempt in range(1, most + 1):
        last = answers.get(before + attempt)
        status = last and last.http_status
        if status is not None and (200 <= status < 300 or status in (401, 403)):
            break
    return attempt, last


def _text_at(element, key):
    value = element.get(key) if isinstance(element, dict) else None
    return value if isinstance(value, str) else None


def fates(reply, n):
    """(outcome, error) of each of a batch's n records."""
    status = reply.http_status if reply else None
    if status is None or not 200 <= status < 300:
        return [("undelivered", f"Batch failed: {'no reply' if status is None else status}")] * n
    try:
        doc = json.loads(reply.reply_body)
    except (TypeError, ValueError):
        doc = None
    doc = doc if isinstance(doc, dict) else {}
    if isinstance(doc.get("results"), list):
        out = []
        for e in doc["results"][:n]:
            ok = _text_at(e, "status") in (None, "success")
            out.append(("loaded", None) if ok else ("failed", _text_at(e, "error") or "Unknown error"))
        return out + [("unaccounted", None)] * (n - len(out))
    if isinstance(doc.get("errors"), list):
        named = {}
        for e in doc["errors"]:
            at = e.get("index") if isinstance(e, dict) else None
            at = at if type(at) is int and at >= 0 else 0
            if at < n:
                named.setdefault(at, _text_at(e, "error") or "Unknown error")
        created = doc.get("created")
        created = created if type(created) is int and created >= 0 else 0
        rest = "loaded" if created >= n - len(named) else "unaccounted"
        return [("failed", named[i]) if i in named else (rest, None) for i in range(n)]
    return [("loaded", None)] * n
