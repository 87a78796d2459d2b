"""Deterministic weighted transducers, compiled to a transition table and evaluated in Spark."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.llm.columns import array_literal, let, record

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer that emits one weighted output symbol per input symbol."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which reads this transducer's output. Weights are multiplied."""

        def step(states: tuple, symbol: int) -> Arc:
            next_state, intermediate, weight = self.step(states[0], symbol)
            other_next_state, output, other_weight = other.step(states[1], intermediate)
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer((self.start, other.start), step)

    def total_weight(
        self, symbols: Column, alphabet: Sequence[int], output_symbol: int
    ) -> Column:
        """Run over an array of symbols and sum the weights of the arcs that emit ``output_symbol``.

        The alphabet must be numbered from 0. All reachable states go into one transition table.
        """
        states, table = [self.start], []
        for state in states:
            for symbol in alphabet:
                target, output, weight = self.step(state, symbol)
                if target not in states:
                    states.append(target)
                table.append(
                    {
                        "to": states.index(target),
                        "weight": weight * (output == output_symbol),
                    }
                )

        def run(arcs: Column) -> Column:
            def follow_arc(acc: Column, symbol: Column) -> Column:
                arc = arcs[acc["state"] * len(alphabet) + symbol]
                return record(state=arc["to"], total=acc["total"] + arc["weight"])

            return F.aggregate(
                symbols, record(state=F.lit(0), total=F.lit(0.0)), follow_arc
            )["total"]

        return let(array_literal(table, "struct<to:int, weight:double>"), run)
