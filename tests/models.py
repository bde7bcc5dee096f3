"""Plain-Python brute-force models used to check the Spark operators.

They follow the documented semantics directly and slowly: a cron rule is
tested minute by minute, a calendar rule day by day.
"""

from __future__ import annotations

import datetime as dt
import re

MACROS = {
    "@hourly": "0 * * * *",
    "@daily": "0 0 * * *",
    "@weekly": "0 0 * * 0",
    "@monthly": "0 0 1 * *",
    "@yearly": "0 0 1 1 *",
}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
DAYS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]
LIMITS = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 7)]


def _field(text: str, lo: int, hi: int, names: list[str] | None, first: int):
    number = {n: first + i for i, n in enumerate(names or [])} | {str(i): i for i in range(100)} | {f"0{i}": i for i in range(10)}
    values = set()
    for item in text.split(","):
        span, slash, s = item.partition("/")
        star, (a, dash, b) = span == "*", span.partition("-")
        if (slash and not s.isdecimal()) or not star and (a not in number or (dash and b not in number)):
            return None
        a, b, s = (None, None, s or None) if star else (number[a], number[b] if dash else None, s or None)
        if a is not None and b is None and s is not None:
            return None
        a = lo if star else int(a)
        b = hi if star else (int(b) if b is not None else a)
        s = int(s) if s is not None else 1
        if not (lo <= a <= b <= hi and s >= 1):
            return None
        values.update(range(a, b + 1, s))
    return values


def parse_cron(text):
    """('ok', fields) or (state, None); fields are value sets plus the two star flags."""
    if text is None or text.strip() == "":
        return "missing", None
    low = text.strip().lower()
    low = MACROS.get(low, low)
    parts = re.split(r"\s+", low)
    if len(parts) != 5:
        return "malformed", None
    names = [None, None, None, MONTHS, DAYS]
    firsts = [0, 0, 0, 1, 0]
    sets = []
    for i, part in enumerate(parts):
        v = _field(part, *LIMITS[i], names[i], firsts[i])
        if v is None:
            return "malformed", None
        sets.append(v)
    sets[4] = {d % 7 for d in sets[4]}
    dom_star = parts[2] == "*"
    dow_star = parts[4] == "*"
    fields = (*sets, dom_star, dow_star)
    if not dom_star and dow_star:
        longest = {2: 29, 4: 30, 6: 30, 9: 30, 11: 30}
        if not any(d <= longest.get(m, 31) for m in sets[3] for d in sets[2]):
            return "never", None
    return "ok", fields


def day_fires(fields, day: dt.date) -> bool:
    minutes, hours, doms, months, dows, dom_star, dow_star = fields
    if day.month not in months:
        return False
    dom = day.day in doms
    dow = (day.isoweekday() % 7) in dows
    if dom_star and dow_star:
        return True
    if dom_star:
        return dow
    if dow_star:
        return dom
    return dom or dow


def fires(fields, t: dt.datetime) -> bool:
    minutes, hours = fields[0], fields[1]
    return t.minute in minutes and t.hour in hours and day_fires(fields, t.date())


def cron_launches(text, start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """Every whole minute t with start < t <= end at which the rule fires."""
    state, fields = parse_cron(text)
    if state != "ok":
        return []
    t = start.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    out = []
    while t <= end:
        if fires(fields, t):
            out.append(t)
        t += dt.timedelta(minutes=1)
    return out


def next_cron(text, as_of: dt.datetime):
    """First firing strictly after ``as_of``, scanning days, then minutes."""
    state, fields = parse_cron(text)
    if state != "ok":
        return None
    day = as_of.date()
    for _ in range(9 * 366):
        if day_fires(fields, day):
            for h in sorted(fields[1]):
                for m in sorted(fields[0]):
                    t = dt.datetime.combine(day, dt.time(h, m))
                    if t > as_of:
                        return t
        day += dt.timedelta(days=1)
    return None


def _ints(text):
    if text is None:
        return None
    out = []
    for piece in text.split(","):
        piece = piece.strip(" ")
        if re.fullmatch(r"[+-]?\d+", piece):
            out.append(int(piece))
    return out


def parse_time(text):
    if text is None:
        return (8, 0, 0)
    parts = text.split(":")
    if len(parts) != 3 or not all(re.fullmatch(r"[+-]?\d+", p.strip(" ")) for p in parts):
        return None
    h, m, s = (int(p.strip(" ")) for p in parts)
    if 0 <= h <= 23 and 0 <= m <= 59 and 0 <= s <= 59:
        return (h, m, s)
    return None


def calendar_launches(start, end, time, frequency, months, weekdays, days, window=None):
    """Launch times of one calendar rule, walking every day of its range."""
    t = parse_time(time)
    if t is None or start is None or end is None:
        return []
    months, weekdays, days = _ints(months), _ints(weekdays), _ints(days)
    lo, hi = start, end
    if window:
        lo, hi = max(lo, window[0]), min(hi, window[1])
    out = []
    d = lo
    while d <= hi:
        ok = months is None or d.month in months
        if ok:
            if frequency is None or frequency == "daily":
                ok = days is None or d.day in days
            elif frequency == "weekly":
                ok = weekdays is not None and d.weekday() in weekdays
            elif frequency == "monthly":
                ok = d.day in (days if days is not None else [1])
            else:
                ok = False
        if ok:
            out.append(dt.datetime.combine(d, dt.time(*t)))
        d += dt.timedelta(days=1)
    return out
