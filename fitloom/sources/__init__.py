"""Readers for the delivered tables and the LIBSVM line parser."""
