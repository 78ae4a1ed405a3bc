"""A plain-Python model of the intake rules, used to check the Spark jobs.

It reads each request with Python's json module (duplicate keys detected by
a pairs hook, numbers kept as Decimal) and applies the rules row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

WHITE = ("\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "    　")
FIELDS = ["source_ref", "registrar_id", "registrar_name", "transaction_type", "domain_name",
          "description", "amount", "vat_amount", "amount_excl_vat", "payment_method",
          "top_up_date", "package_name", "registration_years"]
TYPES = {"Registration", "Renewal", "Auto Renewal", "Restoration Fee", "Transfer Fee", "Refund",
         "Adjustment", "Bank Payment", "CC Payment", "Access Fee", "CC Fees",
         "Registrant Change Fee"}
LIMITS = {"source_ref": 100, "registrar_id": 100, "registrar_name": 255, "transaction_type": 50,
          "domain_name": 255, "description": 500, "payment_method": 50, "package_name": 255}
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?"
                 r"(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$")


class Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    """The JSON value of a text, or None when it is not whole JSON or repeats a key."""
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal,
                          parse_constant=_no_constants)
    except (ValueError, Duplicate, TypeError):
        return None


def value_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        text = format(v.normalize(), "f")
        return "0" if text in ("-0", "0") else text
    return v


def fields_of(obj):
    out = {f: value_text(obj.get(f)) for f in FIELDS}
    if obj.get("source_ref") is None:
        out["source_ref"] = value_text(obj.get("registry_transaction_ref"))
    for f in ("amount_excl_vat", "registration_years"):
        v = obj.get(f)
        out[f + "_is_number"] = isinstance(v, (int, Decimal)) and not isinstance(v, bool)
    return out


def trim(s):
    return None if s is None else s.strip(WHITE)


def dec(t):
    if t is None or not DEC.match(t):
        return None
    d = Decimal(t)
    return d if abs(d) < Decimal(10) ** 20 else None


def integer(t):
    if t is None or not INT.match(t):
        return None
    v = int(Decimal(t))
    return v if -2 ** 31 <= v < 2 ** 31 else None


def instant(t):
    m = ISO.match(t) if t is not None else None
    if not m:
        return None
    try:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
        h, mi, s = (int(m[5]), int(m[6]), int(m[7])) if m[4] else (0, 0, 0)
        micros = int((m[8] or ".")[1:7].ljust(6, "0")) if m[8] else 0
        when = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    if m[10]:
        oh, om = int(m[11]), int(m[12])
        if oh > 23 or om > 59:
            return None
        sign = 1 if m[10] == "+" else -1
        when -= sign * dt.timedelta(hours=oh, minutes=om)
    return when


def cents(d):
    return None if d is None else d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def validation(f):
    t = {k: trim(f[k]) for k in FIELDS}
    errors = []
    for k in ("source_ref", "registrar_id", "registrar_name"):
        if not t[k]:
            errors.append(f"{k}:required")
    kind = f["transaction_type"]
    if not kind:
        errors.append("transaction_type:required")
    elif kind not in TYPES:
        errors.append("transaction_type:allowed")
    if not t["domain_name"]:
        errors.append("domain_name:required")
    a = dec(f["amount"])
    if a is None or a < Decimal("0.01"):
        errors.append("amount:number")
    if not f["vat_amount"]:
        errors.append("vat_amount:required")
    else:
        v = dec(f["vat_amount"])
        if v is None or v < 0:
            errors.append("vat_amount:number")
    if not t["description"]:
        errors.append("description:required")
    if instant(t["top_up_date"]) is None:
        errors.append("top_up_date:date")
    if f["amount_excl_vat"] is not None:
        n = dec(f["amount_excl_vat"])
        if n is None or n < 0:
            errors.append("amount_excl_vat:number")
    if f["registration_years"] is not None:
        y = integer(f["registration_years"])
        if y is None or not 1 <= y <= 10:
            errors.append("registration_years:integer")
    return errors


REQUIRED = {"source_ref", "registrar_id", "registrar_name", "transaction_type", "domain_name",
            "description", "amount", "top_up_date"}


def storage(f, trimmed):
    errors = []
    for k in FIELDS:
        raw = f[k]
        text = trim(raw) if trimmed and k != "transaction_type" else raw
        if k in REQUIRED and raw is None:
            errors.append(f"{k}:missing")
        if k in LIMITS and text is not None and len(text) > LIMITS[k]:
            errors.append(f"{k}:length")
        if k in ("amount", "vat_amount", "amount_excl_vat") and raw is not None:
            d = dec(raw)
            if d is None or abs(d) >= Decimal(10) ** 16:
                errors.append(f"{k}:number")
        if k == "registration_years" and raw is not None:
            y = integer(raw)
            if y is None or not 0 <= y <= 100:
                errors.append(f"{k}:integer")
        if k == "top_up_date" and raw is not None and instant(text) is None:
            errors.append(f"{k}:date")
    return errors


def normalized(f, trimmed):
    def t(k):
        return trim(f[k]) if trimmed and k != "transaction_type" else f[k]

    amount = cents(dec(f["amount"]))
    vat = cents(dec(f["vat_amount"])) if f["vat_amount"] is not None else Decimal("0.00")
    net = cents(dec(f["amount_excl_vat"]))
    if f["amount_excl_vat"] is None or (f["amount_excl_vat_is_number"] and net == 0):
        net = amount - vat
    years = integer(f["registration_years"])
    if f["registration_years"] is None or (f["registration_years_is_number"] and years == 0):
        years = 1
    return {
        "source_ref": t("source_ref"), "registrar_id": t("registrar_id"),
        "registrar_name": t("registrar_name"), "transaction_type": f["transaction_type"],
        "domain_name": t("domain_name"), "description": t("description"), "amount": amount,
        "vat_amount": vat, "amount_excl_vat": net, "payment_method": t("payment_method") or None,
        "top_up_date": instant(t("top_up_date")), "package_name": t("package_name") or None,
        "registration_years": years,
    }


class Obj(list):
    """A JSON object as its list of (key, value) pairs, repeats kept."""


def parse_pairs(text):
    try:
        return True, json.loads(text, object_pairs_hook=Obj, parse_float=Decimal,
                                parse_constant=_no_constants)
    except ValueError:
        return False, None


def unique_keys(obj):
    keys = [k for k, _ in obj]
    return len(keys) == len(set(keys))


def no_repeats(v):
    if isinstance(v, Obj):
        return unique_keys(v) and all(no_repeats(x) for _, x in v)
    if isinstance(v, list):
        return all(no_repeats(x) for x in v)
    return True


def plain(v):
    if isinstance(v, Obj):
        return {k: plain(x) for k, x in v}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def elements(requests):
    """One dict per single payload, batch element and rejected batch request."""
    out = []
    for r in requests:
        base = {"request_seq": r["request_seq"], "received_at": r["received_at"]}
        ok, body = parse_pairs(r["body"])
        usable = ok and isinstance(body, Obj) and unique_keys(body)
        if not r["is_batch"]:
            row = dict(base, position=0, single=True, batch_size=1)
            if not usable:
                out.append(dict(row, usable=False, rejections=["body:malformed"]))
                continue
            f = fields_of(plain(body))
            out.append(dict(row, fields=f, usable=True, rejections=validation(f),
                            storage=storage(f, True)))
            continue
        if not usable:
            out.append(dict(base, position=None, single=False, batch_size=None, usable=False,
                            rejections=["body:malformed"]))
            continue
        items = dict(body).get("transactions")
        if not isinstance(items, list) or isinstance(items, Obj) or not items:
            out.append(dict(base, position=None, single=False, batch_size=None, usable=False,
                            rejections=["transactions:array"]))
            continue
        for i, item in enumerate(items):
            row = dict(base, position=i, single=False, batch_size=len(items))
            if not (isinstance(item, Obj) and no_repeats(item)):
                out.append(dict(row, usable=False, rejections=["element:malformed"]))
                continue
            f = fields_of(plain(item))
            out.append(dict(row, fields=f, usable=True, rejections=[], storage=storage(f, False)))
    return out


def outcomes(rows, stored_refs):
    """Receipt outcome of every element, and the first accepted element per reference."""
    accepted = {}
    for r in rows:
        if r["usable"] and not r["rejections"] and not r["storage"]:
            n = normalized(r["fields"], r["single"])
            r["normalized"] = n
            key = (r["received_at"], r["request_seq"], r["position"])
            ref = n["source_ref"]
            if ref not in accepted or key < accepted[ref][0]:
                accepted[ref] = (key, r)
    result = []
    for r in rows:
        ref = None
        if r["usable"]:
            raw = r["fields"]["source_ref"]
            ref = trim(raw) if r["single"] else raw
        key = (r["received_at"], r["request_seq"], r["position"])
        if r["rejections"]:
            outcome, errors = "rejected", r["rejections"]
        elif ref in stored_refs or (ref in accepted and accepted[ref][0] < key):
            outcome, errors = "duplicate", []
        elif r["storage"]:
            outcome, errors = "rejected", r["storage"]
        else:
            outcome, errors = "new", []
        result.append((r["request_seq"], r["position"], ref, outcome, tuple(errors),
                       r["batch_size"]))
    winners = {ref: r for ref, (_, r) in accepted.items() if ref not in stored_refs}
    return result, winners
