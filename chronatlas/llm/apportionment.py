"""Budget apportionment among a small number of parties, using exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap proportionally."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = (party for party, weight in enumerate(weights) if weight > 0)
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(
            budget * weights[party] / remaining_weight, Fraction(caps[party])
        )
        budget -= shares[party]
        remaining_weight -= weights[party]
    return shares


def allocate_sainte_lague(votes: Sequence[int | Fraction], n_seats: int) -> list[int]:
    """Allocate each seat to the party with the highest quotient ``votes / (2 * seats held + 1)``.

    Ties go to the lowest index. Guaranteed seats are allocated up front, so the running time does
    not depend on ``n_seats``. Increasing ``n_seats`` never reduces a party's allocation.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    min_seats_per_vote = Fraction(max(2 * n_seats - len(votes), 0), 2) / total_votes
    seats = [
        math.ceil(party_votes * min_seats_per_vote - Fraction(1, 2))
        for party_votes in votes
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * seats[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(n_seats - sum(seats)):
        party = heap[0][1]
        seats[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return seats
