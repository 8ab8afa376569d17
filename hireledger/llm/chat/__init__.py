"""Format conversations as training text with a loss mask, using any chat template."""

from hireledger.llm.chat.formatting import format_conversations
from hireledger.llm.chat.templates import (
    CHAT_ML,
    INSTRUCT,
    MarkedTemplate,
    Template,
    Turn,
)

__all__ = [
    "CHAT_ML",
    "INSTRUCT",
    "MarkedTemplate",
    "Template",
    "Turn",
    "format_conversations",
]
