"""Readers, validators and writers: landed reads, sheets, the visit store, snapshots, exports."""
