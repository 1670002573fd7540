"""Reusable DataFrame transformations for building jobs and analyses.

A parameter named ``scrapes`` expects all stored records, including duplicates and corrections. A
parameter named ``votings`` or ``members`` expects deduplicated input with one record per ID, as
returned by ``records.current_votings`` and ``records.current_members``.
"""
