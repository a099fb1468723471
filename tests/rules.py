"""Row-at-a-time statements of the cleaning and fill rules, used only as a
brute-force check of the Spark expressions."""

from __future__ import annotations

import json
import re

NULL_TOKENS = {"#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def genre(raw, empty_list=None):
    if raw is None or raw == "":
        return None
    if not raw.startswith("["):
        return raw
    try:
        items = json.loads(raw)
    except ValueError:
        return raw
    if not isinstance(items, list) or not all(isinstance(x, str) for x in items):
        return raw
    if not items:
        return empty_list
    return ", ".join(items)


def integer(raw, bits=32):
    if raw is None:
        return None
    s = str(raw).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return None
    return v


def company(raw):
    if raw is None or raw in ("", "{}", "[]"):
        return None
    if raw[0] not in "{[":
        return raw
    try:
        data = json.loads(raw)
    except ValueError:
        return None
    if isinstance(data, dict):
        prod = data.get("production")
        if isinstance(prod, list):
            for e in prod:
                if isinstance(e, dict) and isinstance(e.get("company"), dict):
                    name = e["company"].get("name")
                    if isinstance(name, str) and name:
                        return name
        return None
    if isinstance(data, list) and data:
        first = data[0]
        if isinstance(first, dict):
            for k in ("name", "companyName"):
                v = first.get(k)
                if isinstance(v, str) and v:
                    return v
            return None
        if isinstance(first, bool):
            return str(first)
        if isinstance(first, (str, int, float)):
            return str(first)
        return None
    return None


def blank(cell):
    return cell is None or cell.strip() == "" or cell in NULL_TOKENS


def sheet_key(cell):
    if cell is None:
        return None
    s = cell.strip()
    return s if s.startswith("tt") else None


def enrich_payload(text, overwrite, lookup):
    """``(csv_text, error)`` for one payload; ``lookup(key)`` gives
    ``(genre, release_year, program_id)`` or ``None`` for an unknown key."""
    import csv
    import io

    if text is None or text.strip() == "":
        return None, "csv_content is required"
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header = rows[0] if rows else []
    if "IMDB ID" not in header:
        return None, "CSV must have 'IMDB ID' column"
    pos = {h: header.index(h) for h in ("IMDB ID", "Genre(s)", "Primary Genre", "Release Year",
                                         "Fresh vs. Returning") if h in header}
    genre_at = pos.get("Genre(s)", pos.get("Primary Genre"))
    targets = [genre_at, pos.get("Release Year"), pos.get("Fresh vs. Returning")]
    any_eligible = False
    out = [header]
    for r in rows[1:]:
        idv = r[pos["IMDB ID"]] if pos["IMDB ID"] < len(r) else None
        key = sheet_key(idv)
        if key is None:
            out.append(r)
            continue
        any_eligible = True
        g, y, p = lookup(key) or (None, None, None)
        new = {}
        for t, value, usable in ((targets[0], g, bool(g)), (targets[1], None if y is None else str(y), bool(y)),
                                 (targets[2], "Returning" if p else "Fresh", True)):
            if t is None:
                continue
            cur = r[t] if t < len(r) else None
            if (overwrite or blank(cur)) and usable:
                new[t] = value
        if new:
            width = max([len(r)] + [t + 1 for t in new])
            r = [r[i] if i < len(r) else "" for i in range(width)]
            for t, v in new.items():
                r[t] = v
        out.append(r)
    if not any_eligible:
        return text, None
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(out)
    return buf.getvalue(), None
