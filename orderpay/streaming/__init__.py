"""Structured Streaming: the report and the card-testing bursts, kept current."""

from orderpay.streaming.burst_stream import payment_bursts, start_burst_stream

__all__ = ["payment_bursts", "start_burst_stream"]
