"""Readers and writers: declared table schemas, object scans, workbook decoding, sinks."""
