"""A plain repair of conversations, to compare the operator with."""

import hashlib
import re
from functools import lru_cache

SPOKEN = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation.

    ``turns`` holds (turn, role, text) without null roles or texts.
    """
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest())
    turns = sorted(turns, key=key)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, seen = [], set()
    for _, role, text in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))

    @lru_cache(None)
    def best(i, last, inserts=3):
        """Cost, audit and repaired lines from turn i on."""
        found = []
        if inserts:
            cost, audit, said = best(i, SPOKEN[last][0], inserts - 1)
            found.append((cost + 5, "I" + audit, (SPOKEN[last] + ":", *said)))
        if i == len(turns):
            if last in ("", "a"):
                found.append((0, "", ()))
            return min(found, default=(10**9, "", ()))
        _, role, text = turns[i]
        cost, audit, said = best(i + 1, last)
        found.append((cost + 2, "D" + audit, said))
        if faults[i] in ("", "truncated"):
            extra = 5 if faults[i] else 0
            if role[:1] == SPOKEN[last][0] or role[:1] == "s" and last == "":
                cost, audit, said = best(i + 1, role[:1])
                found.append((cost + extra, "K" + audit, (f"{role}:{text}", *said)))
            cost, audit, said = best(i + 1, SPOKEN[last][0])
            found.append((cost + extra + 1, "R" + audit, (f"{SPOKEN[last]}:{text}", *said)))
        return min(found)

    cost, audit, said = best(0, "")
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(said).encode()).hexdigest())
