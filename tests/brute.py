"""Plain-Python statements of rules that have no SQL form, for comparison."""

from __future__ import annotations

import base64
import binascii
import hashlib
import hmac
import re
import unicodedata

WS = "".join(chr(c) for c in range(0x110000)
             if chr(c).isspace() and unicodedata.category(chr(c)) != "Cc" or chr(c) in "\t\n\x0b\x0c\r\x85")
B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")


def strip_ws(s: str) -> str:
    return s.strip(WS)


def key_of(login: str) -> str:
    return login.lower().rstrip(WS)


def scheme_of(v):
    if v is None or strip_ws(v) == "":
        return "blank", None
    if not v.startswith("PBKDF2$"):
        return "plain", None
    parts = v.split("$")
    if len(parts) != 4 or not re.fullmatch(r"[0-9]+", parts[1]):
        return "malformed", None
    n = int(parts[1])
    if not 1 <= n <= 2**31 - 1:
        return "malformed", None
    for part, least in ((parts[2], 8), (parts[3], 1)):
        if not B64.fullmatch(part):
            return "malformed", None
        try:
            if len(base64.b64decode(part, validate=True)) < least:
                return "malformed", None
        except binascii.Error:
            return "malformed", None
    return "pbkdf2", n


def verifies(password: str, stored) -> bool:
    scheme, n = scheme_of(stored)
    if scheme == "blank" or scheme == "malformed":
        return False
    if scheme == "plain":
        return password == stored
    _, _, salt, key = stored.split("$")
    k = base64.b64decode(key)
    got = hashlib.pbkdf2_hmac("sha1", password.encode("utf-8"), base64.b64decode(salt), n, len(k))
    return hmac.compare_digest(got, k)


def verify_all(attempts: list[dict], employees: list[dict]) -> dict:
    """seq -> (employee_id, outcome, panel) by the sign-in rule, row by row."""
    best = {}
    for e in employees:
        k = key_of(e["login"])
        if k not in best or e["employee_id"] > best[k]["employee_id"]:
            best[k] = e
    out = {}
    for a in attempts:
        typed = strip_ws(a["login"])[:50] if a["login"] is not None else None
        pw = a["password"]
        if not typed or pw is None or strip_ws(pw) == "":
            out[a["seq"]] = (None, "missing_field", None)
            continue
        acc = best.get(key_of(typed))
        if acc is None:
            out[a["seq"]] = (None, "not_found", None)
        elif verifies(pw, acc["password_hash"]):
            panel = "admin" if acc["role"].lower() == "admin" else "employee"
            out[a["seq"]] = (acc["employee_id"], "ok", panel)
        else:
            out[a["seq"]] = (acc["employee_id"], "mismatch", None)
    return out
