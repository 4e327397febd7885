"""Operators over DataFrames: ordering, rates, fan-in and fan-out, failures,
enrichment, framing and line cutting."""
