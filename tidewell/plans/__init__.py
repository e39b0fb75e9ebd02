"""The jobs a team runs.

* ``crime``: crime records, the conviction feed, running conviction totals, quarantine,
  re-sent files and the batch form of the clean totals;
* ``clean``: the clean category totals as a stream over landed line files;
* ``messages``: the text topic's feed, archive, word counts and undecodable payloads;
* ``people``: the person topic's typed rows, lateness, copies, rejects and profiles;
* ``ingest``: per-file and per-partition ingest reports.
"""
