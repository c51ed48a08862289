"""Constants that define what the monitors trace and how they report.

The activity tracer attaches 27 kernel probes, grouped in 7 categories,
and ignores events caused by the monitoring tools themselves. The
values below must stay exactly as written: probes and process names are
compared byte for byte.
"""

# The 27 traced probes by category, in the tracer's order.
PROBES_BY_CATEGORY = (
    ("file_system", (
        "tracepoint:syscalls:sys_enter_openat",
        "tracepoint:syscalls:sys_enter_read",
        "tracepoint:syscalls:sys_enter_write",
        "tracepoint:syscalls:sys_enter_unlink",
        "tracepoint:syscalls:sys_enter_chmod",
        "tracepoint:syscalls:sys_enter_chown",
    )),
    ("process_control", (
        "tracepoint:syscalls:sys_enter_execve",
        "tracepoint:syscalls:sys_enter_fork",
        "tracepoint:syscalls:sys_enter_clone",
        "tracepoint:syscalls:sys_enter_kill",
        "tracepoint:syscalls:sys_enter_exit_group",
    )),
    ("network", (
        "tracepoint:syscalls:sys_enter_socket",
        "tracepoint:syscalls:sys_enter_connect",
        "tracepoint:syscalls:sys_enter_bind",
        "tracepoint:syscalls:sys_enter_listen",
        "tracepoint:syscalls:sys_enter_accept",
    )),
    ("security", (
        "tracepoint:syscalls:sys_enter_getuid",
        "tracepoint:syscalls:sys_enter_setuid",
        "tracepoint:syscalls:sys_enter_sethostname",
        "tracepoint:syscalls:sys_enter_mount",
        "tracepoint:syscalls:sys_enter_umount",
    )),
    ("scheduler", (
        "tracepoint:sched:sched_process_fork",
        "tracepoint:sched:sched_process_exec",
        "tracepoint:sched:sched_process_exit",
    )),
    ("kernel_module", (
        "tracepoint:module:module_load",
        "tracepoint:module:module_free",
    )),
    ("cpu_frequency", (
        "tracepoint:power:cpu_frequency",
    )),
)

CATEGORIES = tuple(category for category, _ in PROBES_BY_CATEGORY)

PROBE_CATALOG_ROWS = tuple(
    (probe, category) for category, probes in PROBES_BY_CATEGORY for probe in probes
)

# Process names of the monitoring tools, whose own events the trace drops.
MONITOR_PROCESS_NAMES = ("bpftrace", "tracer.bt", "tcpconnect.py", "dddos.py")

# Tag that starts the connect tracer's trace-pipe messages.
CONNECT_MESSAGE_TAG = "trace_tcp4connect"

# Flood detector defaults: alert above this many packets in a burst, and a
# gap of at least this many nanoseconds ends the burst.
MAX_PACKETS = 1000
GAP_NS = 1_000_000

# Text of the flood detector's alert lines and report header.
ALERT_MESSAGE = "DDOS Attack => nb of packets up to now : "
ALERT_REPORT_HEADER = "%-26s %-10s" % ("TIME(s)", "MESSAGE")

# Header of the fixed-width connection report.
CONNECTION_REPORT_HEADER = "%-6s %-12s %-16s %-16s %-4s" % (
    "PID", "COMM", "SADDR", "DADDR", "DPORT")


def probe_catalog_df(spark):
    """The built-in probe catalog as a two-column DataFrame."""
    from tracelake.schemas import PROBE_CATALOG
    return spark.createDataFrame(list(PROBE_CATALOG_ROWS), PROBE_CATALOG)

# Probes that begin and end a program.
EXEC_PROBE = "tracepoint:sched:sched_process_exec"
EXIT_PROBE = "tracepoint:sched:sched_process_exit"

# Sequences of events that tell of an intrusion: a shell opened over the
# network, and a program that was written to disk, made executable and run.
SEQUENCES = {
    name: tuple(f"tracepoint:syscalls:sys_enter_{call}" for call in calls) for name, calls in (
        ("remote_shell", ("socket", "connect", "execve")),
        ("dropped_program", ("openat", "write", "chmod", "execve")),
    )
}
