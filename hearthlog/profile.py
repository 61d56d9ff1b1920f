"""Vocabulary and thresholds of the appliance fleet.

All operators read their key names and time limits from one frozen Profile so
that the same code can serve another device fleet with other names. The
defaults are the vendor vocabulary and the collector's operating constants.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    # Payload keys of the vendor vocabulary.
    active_program: str = "BSH.Common.Root.ActiveProgram"
    selected_program: str = "BSH.Common.Root.SelectedProgram"
    operation_state: str = "BSH.Common.Status.OperationState"
    remaining_time: str = "BSH.Common.Option.RemainingProgramTime"
    program_finished: str = "BSH.Common.Event.ProgramFinished"
    local_control: str = "BSH.Common.Status.LocalControlActive"
    # Enumeration values compared against payload text.
    present_state: str = "BSH.Common.EnumType.EventPresentState.Present"
    operation_state_prefix: str = "BSH.Common.EnumType.OperationState."
    # Operation states that mean a program is under way.
    running_states: tuple[str, ...] = ("Run", "Pause", "Aborting", "DelayedStart")
    # Error keys with a fixed meaning for program requests.
    no_program_active: str = "SDK.Error.NoProgramActive"
    no_program_selected: str = "SDK.Error.NoProgramSelected"
    offline: str = "SDK.Error.HomeAppliance.Connection.Initialization.Failed"
    unsupported_operation: str = "SDK.Error.UnsupportedOperation"
    wrong_operation_state: str = "SDK.Error.WrongOperationState"
    # Marker substrings of alert and setting keys.
    alert_marker: str = ".Event."
    setting_marker: str = ".Setting."
    # Thresholds, in seconds.
    session_silence_s: float = 5400.0
    throttle_s: float = 300.0
    feed_silence_s: float = 120.0
    session_refresh_s: float = 6 * 3600.0
    # Length of the time chunks that ordered scans are split into, so that one
    # busy appliance is spread over many tasks instead of one.
    scan_chunk_s: int = 86400
    # The same for keep-alives: those of all feeds share the empty appliance id.
    keep_alive_chunk_s: int = 300

    @property
    def run_state(self) -> str:
        return self.operation_state_prefix + "Run"

    @property
    def running_state_values(self) -> list[str]:
        return [self.operation_state_prefix + s for s in self.running_states]


DEFAULT_PROFILE = Profile()

# The twelve envelope kinds, in binary sort order.
EVENT_KINDS = (
    "ACTIVE-PROGRAM-REQUEST",
    "CONNECTED",
    "DEPAIRED",
    "DISCONNECTED",
    "EVENT",
    "KEEP-ALIVE",
    "NOTIFY",
    "PAIRED",
    "SELECTED-PROGRAM-REQUEST",
    "SETTINGS-REQUEST",
    "STATUS",
    "STATUS-REQUEST",
)

# Follow-up request types, in the order they are sent, and the envelope kind
# that carries each answer.
REQUEST_TYPES = ("status", "settings", "active_program", "selected_program")
REQUEST_KINDS = {
    "status": "STATUS",
    "settings": "SETTINGS",
    "active_program": "ACTIVE-PROGRAM",
    "selected_program": "SELECTED-PROGRAM",
}
