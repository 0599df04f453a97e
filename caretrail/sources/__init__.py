"""Readers and writers: raw documents, lookup tables, the table store, deliveries and exports."""
