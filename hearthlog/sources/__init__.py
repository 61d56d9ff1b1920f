"""Readers that turn raw captures into envelopes, with a reject output each.

An envelope is one message from an appliance feed: kind (``event``), epoch
seconds of receipt (``timestamp``), an optional appliance id, and a payload
(``data``) or an error (``error``). Payloads stay VARIANT inside the engine
(``data_v``, ``error_v``) so that each JSON text is parsed once; the public
outputs render them as JSON text.
"""
