"""A slow reference `.pgen` reader that follows the format specification, for comparison tests."""

import io


class _ByteReader(io.BytesIO):
    def number(self, n_bytes: int) -> int:
        data = self.read(n_bytes)
        if len(data) < n_bytes:
            raise EOFError
        return int.from_bytes(data, "little")

    def array(self, count: int, bit_width: int) -> list[int]:
        bits = f"{self.number(-(-count * bit_width // 8)):0{count * bit_width}b}"[::-1]
        return [
            int(bits[offset : offset + bit_width][::-1], 2)
            for offset in range(0, count * bit_width, bit_width)
        ]

    def varint(self) -> int:
        byte = self.number(1)
        return byte if byte < 128 else byte - 128 + 128 * self.varint()

    def sample_list(self, n_samples: int, with_codes: bool) -> dict[int, int | None]:
        length = self.varint()
        group_starts = [
            self.number(-(-n_samples.bit_length() // 8)) for _ in range(0, length, 64)
        ]
        self.number(max(len(group_starts) - 1, 0))
        codes = self.array(length, 2) if with_codes else [None] * length
        samples = []
        for idx in range(length):
            samples.append(
                samples[-1] + self.varint() if idx % 64 else group_starts[idx // 64]
            )
        return dict(zip(samples, codes))


def read_records(data: bytes) -> list[tuple[int, list[int], dict[int, float]]]:
    """Return each record's type, calls and dosages by sample. Raise EOFError on truncated input."""
    reader = _ByteReader(data)
    _, mode, n_records, n_samples, control_byte = map(reader.number, (2, 1, 4, 4, 1))
    if mode == 0x02:
        return [(0, reader.array(n_samples, 2), {}) for _ in range(n_records)]
    block_sizes = [
        min(2**16, n_records - start) for start in range(0, n_records, 2**16)
    ]
    record_types = []
    reader.array(len(block_sizes), 64)
    for block_size in block_sizes:
        record_types += reader.array(block_size, 8 if control_byte & 4 else 4)
        reader.array(block_size, 8 * (1 + control_byte % 4))
        reader.array(block_size if control_byte >= 0xC0 else 0, 1)
    records, base_calls = [], []
    for record_type in record_types:
        calls = _read_calls(reader, record_type % 8, n_samples, base_calls)
        base_calls = base_calls if record_type % 8 in (2, 3) else calls
        if record_type & 0x10:
            is_explicit, *is_phased = reader.array(1 + calls.count(1), 1)
            reader.array(is_explicit * sum(is_phased), 1)
        records.append(
            (record_type, calls, _read_dosages(reader, record_type & 0x60, n_samples))
        )
    return records


def _read_calls(
    reader: _ByteReader, encoding: int, n_samples: int, base_calls: list[int]
) -> list[int]:
    if encoding == 0:
        return reader.array(n_samples, 2)
    if encoding == 1:
        low_code, delta = divmod(reader.number(1), 4)
        base_calls = [low_code + delta * bit for bit in reader.array(n_samples, 1)]
    elif encoding >= 4:
        base_calls = [encoding - 4] * n_samples
    difflist = reader.sample_list(n_samples, with_codes=True)
    calls = [difflist.get(sample, call) for sample, call in enumerate(base_calls)]
    return [{0: 2, 2: 0}.get(call, call) for call in calls] if encoding == 3 else calls


def _read_dosages(
    reader: _ByteReader, encoding: int, n_samples: int
) -> dict[int, float]:
    samples = range(n_samples if encoding else 0)
    if encoding == 0x20:
        samples = reader.sample_list(n_samples, with_codes=False)
    elif encoding == 0x60:
        samples = [
            sample for sample, bit in enumerate(reader.array(n_samples, 1)) if bit
        ]
    raw_dosages = {sample: reader.number(2) for sample in samples}
    return {
        sample: value / 16_384
        for sample, value in raw_dosages.items()
        if value != 65_535
    }
