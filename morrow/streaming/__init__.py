"""Incremental jobs that update tables as files arrive, including late and out-of-order data.

Each ``follow_*`` function takes an inbox with one subfolder per feed, processes the files added
since its last call, and returns the table it maintains. Each ``stream_*`` job replays a landed
feed through its ``follow_*`` function, which is how a new deployment backfills its tables.
"""
