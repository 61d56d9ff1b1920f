"""DataFrame -> DataFrame operators over envelopes and the event table."""
