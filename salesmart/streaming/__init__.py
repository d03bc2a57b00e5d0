"""Structured Streaming jobs for order messages and price bars.

Each sink is a class with a ``writer`` that takes the stream and a ``table`` that holds the result;
:mod:`salesmart.streaming.running` starts a writer. No job sets a watermark, because late messages must never
be dropped. Unbounded state is therefore kept in tables rather than in the state store.
"""
