"""Lazy DataFrame-to-DataFrame operators over monthly tables and ledgers. None of them reads or writes files."""
