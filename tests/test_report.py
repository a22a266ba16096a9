"""Running totals of a report against the same report computed anew."""
import datetime
import random

from barwise.operators.report import reports_by_day

DAY = datetime.date(2024, 1, 1)


def _summary(since, date, closes):
    """What the bars of a date, one a minute, add to a report."""
    known, returns = None, []
    for c in closes:
        if known and c is not None:
            returns.append(c / known - 1)
        elif known:
            returns.append(0.0)
        known = known if c is None else c
    real = [c for c in closes if c is not None]
    before = next((k for k, c in enumerate(closes) if c is not None), len(closes))
    return {"since": since, "date": date, "n_bars": len(closes), "returns": sum(returns) if returns else None,
            "n_returns": len(returns), "n_before_close": before, "first_close": real[0] if real else None,
            "last_close": real[-1] if real else None, "latest": closes[::-1][:5],
            "last_ts": datetime.datetime.combine(date, datetime.time(9, len(closes)))}


def test_reports_equal_those_computed_anew():
    r = random.Random(8)
    day = lambda k: DAY + datetime.timedelta(k)
    for _ in range(200):
        versions = {}
        for _ in range(r.randint(1, 25)):
            closes = [r.choice([None, None, 1.0, 2.0, 3.0, 4.0]) for _ in range(r.randint(1, 7))]
            versions[r.randint(0, 8), r.randint(0, 6)] = closes
        rows = [_summary(day(since), day(date), closes) for (since, date), closes in versions.items()]
        r.shuffle(rows)
        got = {row["day"]: row for row in reports_by_day(rows, [day(k) for k in range(9)])}
        for k in range(9):
            held = {date: closes for (since, date), closes in sorted(versions.items()) if since <= k}
            if not held:
                assert day(k) not in got
                continue
            whole = _summary(day(k), day(max(held)), [c for date in sorted(held) for c in held[date]])
            assert got[day(k)]["n_bars"] == whole["n_bars"]
            mean = whole["returns"] / whole["n_returns"] if whole["n_returns"] else None
            assert (mean is None) == (got[day(k)]["mean_return"] is None)
            assert mean is None or abs(got[day(k)]["mean_return"] - mean) < 1e-12
            latest = whole["latest"]
            average = sum(latest) / 5 if len(latest) == 5 and None not in latest else None
            assert got[day(k)]["last_moving_avg"] == average
