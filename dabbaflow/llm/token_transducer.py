"""A piece tokenizer compiled, as texts need it, to a transducer that counts tokens.

Byte-pair merging is local: a split of a text into pieces is the tokenizer's
own exactly if every two neighbouring pieces come out unchanged when they are
encoded alone.  The last piece of each prefix of a text is therefore decided by
the last pieces of the few shorter prefixes that a vocabulary entry can still
reach back to.  Those, with their token counts relative to the current one, are
the state; reading a character moves to the next state and emits the change of
the token count.  No entry holds a space after another character, so each word
start leads to one common state: the transducer forgets what came before.
"""

from __future__ import annotations

import numpy as np
import sentencepiece

from .keytable import KeyTable

SPACE = "▁"
#: Symbol 0 starts a text: it leads from any state to the first one and emits nothing.
START = 0
#: Symbols 1 to 4: a character outside the vocabulary, emitted as its 1 to 4 UTF-8 bytes.
OTHERS = 4
CHUNK = 128
#: Texts are read in slices of about so many characters, and states beyond this number are compiled anew.
SLICE, MOST_STATES = 1 << 20, 1 << 20
#: A kind of chunk and one of its entry states make one number: kind * STATES + state.
STATES = 1 << 32
PROBES = ("", " ", "a", "  ab  c\n", "It's 12 cafés　<s>\t中\U0001f600 " + " " * 19 + "x", "aaaaaaaaaaaaaaaaaaaaaaaa")


class TokenTransducer:
    """Counts the tokens that a sentencepiece BPE model with byte fallback gives."""

    def __init__(self, model_file: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.score = {library.id_to_piece(i): library.get_score(i) for i in ids}
        self.prefixes = {piece[:n] for piece in self.score for n in range(len(piece) + 1)}
        self.inner = {piece[n : n + 2] for piece in self.score for n in range(len(piece) - 1)}
        characters = sorted({c for piece in self.score for c in piece})
        self.symbol_of = np.empty(0x110000, np.int32)
        for n, (low, high) in enumerate(((0, 0x80), (0x80, 0x800), (0x800, 0x10000), (0x10000, 0x110000)), 1):
            self.symbol_of[low:high] = n
        self.symbol_of[[ord(c) for c in characters]] = np.arange(len(characters)) + OTHERS + 1
        self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE)]
        self.characters = [""] * (OTHERS + 1) + characters
        self.width = len(self.characters)
        self._forget()
        for text in PROBES:
            if self.count([text])[0] != len(library.encode(text)):
                raise ValueError(f"{model_file} is not a byte-fallback BPE model without text normalisation")

    def _forget(self) -> None:
        """Drops all that was compiled, to bound the memory that it takes."""
        first = ("", ((0, "", 0),))
        self.apart: dict[tuple[str, str], bool] = {}
        self.states, self.numbers = [first], {first: 0}
        self.known, self.moves, self.emits = KeyTable(), np.zeros(0, np.int32), np.zeros(0, np.int8)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces ends in just these two."""
        if not left:
            return True
        if (left, right) not in self.apart:
            parts = list(left + right)
            while len(parts) > 1:
                merges = [(-self.score[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
                if not merges:
                    break
                n = min(merges)[1]
                parts[n : n + 2] = [parts[n] + parts[n + 1]]
            self.apart[left, right] = parts == [left, right]
        return self.apart[left, right]

    def _step(self, state: int, symbol: int) -> tuple[int, int]:
        """The next state and the change of the token count."""
        if symbol == START:
            return 0, 0
        if symbol <= OTHERS:
            return 0, symbol
        suffix, ends = self.states[state]
        character = self.characters[symbol]
        grown = suffix + character
        # ends: for each suffix that starts an entry, its length, the piece before it and the count there
        for length, before, count in ends:
            piece = grown[len(grown) - length - 1 :]
            if piece in self.score and self._stay_apart(before, piece):
                break
        else:
            raise AssertionError(f"no piece ends at {grown!r}")
        emitted = count + 1
        later = []
        for length, before, count in ends:
            tail = grown[len(grown) - length - 1 :]
            if tail in self.prefixes:
                # a boundary that no entry spans needs no memory of the piece before it
                later.append((length + 1, before if before and before[-1] + tail[0] in self.inner else "", count - emitted))
        later.append((0, piece, 0))
        key = (grown[len(grown) - later[0][0] :] if later[0][0] else "", tuple(later))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], emitted

    def _compile(self, keys: np.ndarray) -> None:
        """Adds transitions to the table."""
        steps = np.array([self._step(*divmod(key, self.width)) for key in keys.tolist()])
        rows = self.known.size + len(keys)
        if rows > len(self.moves):
            self.moves, self.emits = (np.concatenate([x[: self.known.size], np.zeros(rows, x.dtype)]) for x in (self.moves, self.emits))
        self.moves[rows - len(keys) : rows], self.emits[rows - len(keys) : rows] = steps.T
        self.known.add(keys)

    def _read(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of many readers at once."""
        keys = states * np.int64(self.width) + symbols
        rows = self.known.find(keys)
        if rows.min(initial=0) < 0:
            self._compile(np.unique(keys[rows < 0]))
            rows = self.known.find(keys)
        return self.moves[rows], self.emits[rows]

    def _settle(self, columns: np.ndarray, chunks: np.ndarray, state: np.ndarray, after: np.ndarray, emitted: np.ndarray | None = None) -> np.ndarray:
        """Reads chunks from other entry states, each as far as it differs from the first reading; gives their last states.

        emitted: takes over the changes of the token count, if given.
        """
        last = after[-1, chunks]
        active = np.arange(len(chunks))
        for n in range(CHUNK):
            state, change = self._read(state, columns[n, chunks[active]])
            if emitted is not None:
                emitted[n, chunks[active]] = change
            apart = state != after[n, chunks[active]]
            active, state = active[apart], state[apart]
            if not len(active):
                return last
        last[active] = state
        return last

    def _state_maps(self, columns: np.ndarray, after: np.ndarray, sample: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each kind of chunk and each state in which one may be entered, as sorted numbers: the state in which it ends.

        A map covers all states in which a neighbour before can end, from
        whatever entry state of its own map.  These are few: chunks forget
        where they came from at a word start, and long words of one pattern
        pass through few states.
        """
        before, behind = np.divmod(np.unique(kind[:-1] * len(sample) + kind[1:]), len(sample))
        entries = fresh = np.arange(len(sample)) * STATES
        ends = last = after[-1, sample].astype(np.int64)
        while len(fresh):
            low, high = (np.searchsorted(before, fresh // STATES, side) for side in ("left", "right"))
            pairs = np.repeat(low - np.cumsum(high - low) + high - low, high - low)
            fresh = np.unique(behind[pairs + np.arange(len(pairs))] * STATES + np.repeat(last, high - low))
            fresh = fresh[~np.isin(fresh, entries)]
            last = self._settle(columns, sample[fresh // STATES], fresh % STATES, after).astype(np.int64)
            entries, ends = np.concatenate([entries, fresh]), np.concatenate([ends, last])
        order = np.argsort(entries)
        return entries[order], ends[order]

    def _entries(self, columns: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The state in which each chunk is entered, by a parallel prefix scan over the chunks' state maps.

        Chunks of equal content share a map.  Each turn of the scan composes
        neighbouring maps, which doubles the number of chunks that one spans.
        """
        chunks = after.shape[1]
        content = np.ascontiguousarray(columns.T).view(f"V{CHUNK * columns.itemsize}").ravel()
        _, sample, kind = np.unique(content, return_index=True, return_inverse=True)
        entries, ends = self._state_maps(columns, after, sample, kind)
        first = np.searchsorted(entries, np.arange(len(sample) + 1) * STATES)
        place = np.concatenate([[0], np.cumsum(np.diff(first)[kind])])
        chunk = np.repeat(np.arange(chunks), np.diff(place))
        row = np.arange(place[-1]) - place[chunk] + first[kind[chunk]]
        behind = np.minimum(chunk + 1, chunks - 1)
        jump = place[behind] + np.searchsorted(entries, kind[behind] * STATES + ends[row]) - first[kind[behind]]
        jump = np.minimum(jump, place[-1] - 1)  # nothing follows the last chunk
        path = np.zeros(1, np.int64)  # the first chunk is entered in the first state
        while len(path) < chunks:
            path = np.concatenate([path, jump[path]])
            jump = jump[jump]
        return entries[row[path[:chunks]]] % STATES

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """The change of the token count at each symbol of a stream that begins with START.

        All chunks of the stream are read at once, as if each began a text.
        The chunks' state maps give the true entry states, and chunks entered
        in another state than assumed are corrected.
        """
        chunks = -(-len(symbols) // CHUNK)
        columns = np.zeros(chunks * CHUNK, np.int32)
        columns[: len(symbols)] = symbols
        columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T)
        after, emitted = np.empty((CHUNK, chunks), np.int32), np.empty((CHUNK, chunks), np.int8)
        state = np.zeros(chunks, np.int32)
        for n in range(CHUNK):
            state, emitted[n] = self._read(state, columns[n])
            after[n] = state
        entry = self._entries(columns, after)
        other = np.flatnonzero(entry)
        self._settle(columns, other, entry[other], after, emitted)
        return emitted.T.reshape(-1)[: len(symbols)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, without begin, end or other added tokens."""
        counts, first, size = [np.zeros(0, np.int64)], 0, 0
        for n, text in enumerate(texts, 1):
            size += len(text)
            if size >= SLICE or n == len(texts):
                counts.append(self._count(texts[first:n]))
                first, size = n, 0
        return np.concatenate(counts)

    def _count(self, texts: list[str]) -> np.ndarray:
        if len(self.states) > MOST_STATES:
            self._forget()
        marked = "".join("\ud800" + SPACE + text if text else "\ud800" for text in texts)
        points = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol_of[points]
        starts = np.flatnonzero(points == 0xD800)
        symbols[starts] = START
        return np.add.reduceat(self.emissions(symbols), starts, dtype=np.int64)
