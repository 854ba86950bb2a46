from wordloom.llm.preferences import format_preferences

TURNS = "conv_id bigint, turn int, role string, text string, prompt string"


def completion(*turns):
    out = []
    for role, text in turns:
        out += [(f"<|im_start|>{role}\n", False), (f"{text}<|im_end|>\n", role == "assistant")]
    return out


def rows_of(df):
    return {r["conv_id"]: (r["shared_turns"], r["prompt"], [tuple(p) for p in r["chosen"]],
                           [tuple(p) for p in r["rejected"]]) for r in df.collect()}


def test_shared_turns_are_the_prompt(spark):
    # Chat turns made up for this test.
    start = [(1, 1, "user", "hi", "x"), (1, 2, "assistant", "hello", "x"), (1, 3, "user", "and?", "x")]
    chosen = [*reversed(start), start[0], (1, 4, "assistant", "bye", "x"), (2, 1, "user", "same", "x"),
              (3, 1, "user", "alone", "x"), (4, 1, None, None, "x"), (4, 2, "assistant", "more", "x")]
    rejected = [*start, (1, 4, "assistant", "what", "x"), (1, 5, "user", "oh", "x"), (2, 1, "user", "same", "x"),
                (4, 1, "", "", "x")]
    got = rows_of(format_preferences(spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS)))
    prompt = "".join(text for text, _ in completion(("user", "hi"), ("assistant", "hello"), ("user", "and?")))
    assert got == {
        1: (3, prompt, completion(("assistant", "bye")), completion(("assistant", "what"), ("user", "oh"))),
        2: (1, "<|im_start|>user\nsame<|im_end|>\n", [], []),
        3: (0, "", completion(("user", "alone")), []),
        4: (1, "<|im_start|>\n<|im_end|>\n", completion(("assistant", "more")), []),
    }


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert format_preferences(nothing, nothing).count() == 0
