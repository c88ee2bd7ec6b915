"""DataFrame-to-DataFrame operators; each works on batch input, and the
row-wise ones on streaming input too. Import the submodules directly:
``ingest``, ``cards``, ``ticks``, ``dedup``, ``transactions``, ``landing``,
``ordering``, ``changelog`` and ``joins``."""
